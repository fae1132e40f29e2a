-- After the stream has consumed the feed the store holds the whole trail, earliest delivery winning.
SELECT * EXCLUDE (delivered_at, page_id, _copy_nulls, _copy_hash, _envelope_resources, _record_resources) FROM trail
