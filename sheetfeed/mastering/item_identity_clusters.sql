-- Each record with the lowest record, and the number of records, that its codes lead to.
SELECT record_id, cluster_id, cluster_size FROM hosted_clusters
