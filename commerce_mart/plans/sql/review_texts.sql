-- Every review, with its message if eligible, and whether that is mostly white space.
SELECT review_id, order_id, review_score, review_comment_message AS written,
       CASE WHEN length(trim(written, ' ')) > 20 THEN written END AS message,
       length(regexp_replace(
           message, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) < 20
           AS is_padding
FROM raw_order_reviews
