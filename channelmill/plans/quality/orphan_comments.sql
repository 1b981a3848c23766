WITH videos AS (SELECT * FROM {{typed_videos}})
SELECT channel, workflow, comment_id, video_id,
    CASE
        WHEN video_id IS NULL THEN 'no_video_id'
        WHEN EXISTS (FROM videos v WHERE v.channel = c.channel AND v.workflow = c.workflow AND v.video_id = c.video_id)
            THEN 'video_dropped'
        WHEN EXISTS (FROM videos v WHERE v.video_id = c.video_id) THEN 'other_run'
        ELSE 'unknown_video'
    END AS reason
FROM {{clean_comments}} c
ANTI JOIN {{usable_videos}} USING (channel, workflow, video_id)
