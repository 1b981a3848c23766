SELECT api, response_id, channel, workflow, reason, if(api = 'comment', 'skip_video', 'fail_run') AS effect,
    error_reason
FROM (
    SELECT 'channel' AS api, response_id, channel, workflow, reason, error_reason FROM {{current_channel_responses}}
    UNION ALL
    SELECT 'playlist', response_id, channel, workflow, reason, error_reason FROM {{current_playlist_pages}}
    UNION ALL
    SELECT 'video', response_id, channel, workflow, reason, error_reason FROM {{current_video_responses}}
    UNION ALL
    SELECT 'comment', response_id, channel, workflow, reason, error_reason FROM {{current_comment_responses}}
)
WHERE reason IS NOT NULL
