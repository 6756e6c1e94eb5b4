-- The hosted records whose key is not a number above zero.
SELECT record_id, feed, loaded_at, mdm_sort FROM hosted_items WHERE (key_value > 0) IS NOT TRUE
