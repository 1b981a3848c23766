WITH uses AS (SELECT video_id, tag, count(*) OVER (PARTITION BY tag) AS videos FROM {{video_tags}})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos_both, a.videos AS videos_a, b.videos AS videos_b
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY ALL
HAVING count(*) >= 3
