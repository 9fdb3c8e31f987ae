"""Weekly change processing: snapshot diffs, upserts, version history and incremental refreshes."""
