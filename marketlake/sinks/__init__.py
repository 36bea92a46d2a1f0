"""Writers: staged publish, full refresh, keyed upsert, partition overwrite, load metrics."""
