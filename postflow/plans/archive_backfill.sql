-- The eight window reports over the typed post archive (DuckDB SQL over the table
-- status_archive), tagged by report, with group values as text.
WITH posts AS (
    SELECT payload.Id AS post_id,
           payload.CreatedAt AS created_at_ms,
           payload."Text" AS text,
           payload.FavoriteCount AS favorite_count,
           payload.Retweet AS is_repost,
           payload.RetweetCount AS repost_count,
           payload."User".FollowersCount AS followers_count,
           payload."User".Verified AS verified,
           payload.Lang AS lang,
           payload."User"."Location" AS location
    FROM status_archive
),
timed AS (
    SELECT *,
           CASE WHEN (created_at_ms - created_at_ms % 1000) // 1000
                     BETWEEN -62135596800 AND 253402300799
                THEN (created_at_ms - created_at_ms % 1000) // 1000 END AS secs,
           CASE WHEN text = '' THEN 1
                WHEN rtrim(text, ' ') = '' THEN 0
                ELSE length(rtrim(text, ' ')) - length(replace(rtrim(text, ' '), ' ', '')) + 1
           END AS word_count
    FROM posts
),
valid AS (
    SELECT * FROM timed WHERE text IS NOT NULL AND created_at_ms IS NOT NULL
),
five AS (
    SELECT v.*, secs - ((secs % 60) + 60) % 60 - 60 * i AS ws
    FROM valid v, range(5) r(i)
    WHERE secs IS NOT NULL
),
ten AS (
    SELECT t.*, secs - ((secs % 300) + 300) % 300 - 300 * i AS ws
    FROM timed t, range(2) r(i)
    WHERE secs IS NOT NULL AND post_id IS NOT NULL AND location IS NOT NULL
),
tokens AS (
    SELECT ws, unnest(list_filter(string_split(text, ' '), lambda x: contains(x, '#'))) AS hashtag
    FROM five
),
reports AS (
    SELECT 'average' AS report, ws, 300 AS size, NULL AS group_value,
           avg(word_count) AS avg_words, count(post_id) AS post_count
    FROM five WHERE repost_count >= 0 GROUP BY ws
    UNION ALL
    SELECT 'viral', ws, 300, NULL, avg(word_count), count(post_id)
    FROM five WHERE repost_count >= 100 GROUP BY ws
    UNION ALL
    SELECT 'favorite', ws, 300, NULL, avg(word_count), count(post_id)
    FROM five WHERE favorite_count >= 50 GROUP BY ws
    UNION ALL
    SELECT 'influenced', ws, 300, NULL, NULL, count(post_id)
    FROM five WHERE verified OR followers_count >= 300 GROUP BY ws
    UNION ALL
    SELECT 'retweet', ws, 300,
           CASE WHEN is_repost THEN 'true' WHEN NOT is_repost THEN 'false' END, NULL, count(*)
    FROM five GROUP BY ws, is_repost
    UNION ALL
    SELECT 'language', ws, 300, lang, NULL, count(*)
    FROM five GROUP BY ws, lang
    UNION ALL
    SELECT 'location', ws, 600, location, NULL, count(*)
    FROM ten GROUP BY ws, location
    UNION ALL
    SELECT 'hashtag', ws, 300, hashtag, NULL, count(*)
    FROM tokens GROUP BY ws, hashtag
)
SELECT report,
       make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + size) * 1000000) AS window_end,
       group_value,
       CAST(avg_words AS DOUBLE) AS avg_words,
       CAST(post_count AS BIGINT) AS post_count
FROM reports
