-- The flat post table of the typed post archive (DuckDB SQL over the table status_archive):
-- one row per archived copy, member mapping, word count and event time as in the topic jobs.
SELECT archive_seq,
       payload.Id AS post_id,
       payload.CreatedAt AS created_at_ms,
       payload."Text" AS text,
       payload."Source" AS source,
       payload.FavoriteCount AS favorite_count,
       payload.Retweet AS is_repost,
       payload.RetweetCount AS repost_count,
       payload."User".Id AS user_id,
       payload."User".FollowersCount AS followers_count,
       payload."User".FriendsCount AS friends_count,
       payload."User".StatusesCount AS statuses_count,
       payload."User".Verified AS verified,
       CAST(len(payload.UserMentionEntities) AS INTEGER) AS mention_count,
       payload.Lang AS lang,
       payload."User"."Location" AS location,
       CAST(CASE WHEN payload."Text" = '' THEN 1
                 WHEN rtrim(payload."Text", ' ') = '' THEN 0
                 ELSE length(rtrim(payload."Text", ' '))
                      - length(replace(rtrim(payload."Text", ' '), ' ', '')) + 1
            END AS INTEGER) AS word_count,
       CASE WHEN (payload.CreatedAt - payload.CreatedAt % 1000) // 1000
                 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(((payload.CreatedAt - payload.CreatedAt % 1000) // 1000) * 1000000)
       END AS event_time
FROM status_archive
