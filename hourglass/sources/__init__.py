"""Readers for the record feed, the older shard index and the request logs."""
