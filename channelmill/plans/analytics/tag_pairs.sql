SELECT *, videos_both * (SELECT count(DISTINCT video_id) FROM {{video_tags}}) / (videos_a * videos_b) AS lift
FROM {{shared_tags}}
