"""Writing results: snapshot tables, keyed upserts, serving tables, daily merges."""
