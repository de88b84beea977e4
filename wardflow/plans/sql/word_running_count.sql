-- Messages per exact word (replays once, null words dropped).
SELECT word, count(*) AS cnt
FROM (SELECT DISTINCT partition_id, msg_offset, word FROM word_events) w
WHERE word IS NOT NULL GROUP BY word
