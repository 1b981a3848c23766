SELECT *, shared_authors / (authors_a + authors_b - shared_authors) AS jaccard
FROM {{shared_authors}}
WHERE channel_a < channel_b
