"""Writers: full refresh, append, append of new keys, period replacement,
partitioned exports and checked publication."""
