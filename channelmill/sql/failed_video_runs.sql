SELECT workflow FROM {{current_playlist_pages}} WHERE reason IS NOT NULL
UNION
SELECT workflow FROM {{current_video_responses}} WHERE reason IS NOT NULL
