-- Both directions of each two channels with an author in common.
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY channel) AS authors
    FROM (SELECT DISTINCT channel, author_display_name FROM {{current_comments}} WHERE author_display_name IS NOT NULL)
)
SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_authors,
    a.authors AS authors_a, b.authors AS authors_b
FROM audience a JOIN audience b ON a.author_display_name = b.author_display_name AND a.channel <> b.channel
GROUP BY ALL
