WITH RECURSIVE edges AS MATERIALIZED (SELECT * FROM {{shared_authors}}),
nodes AS MATERIALIZED (
    SELECT channel_a AS channel, count(*) AS neighbours, sum(shared_authors)::BIGINT AS total_weight,
        count(*) OVER () AS n
    FROM edges
    GROUP BY channel_a
),
scores AS (
    SELECT channel, 0 AS iteration, 1 / n AS score FROM nodes
    UNION ALL
    SELECT channel_b, iteration + 1, 0.15 / n + 0.85 * sum(score * shared_authors / total_weight)
    FROM scores JOIN nodes USING (channel) JOIN edges ON channel_a = channel
    WHERE iteration < 20
    GROUP BY channel_b, iteration, n
)
SELECT channel, neighbours, total_weight, score FROM nodes JOIN scores USING (channel) WHERE iteration = 20
