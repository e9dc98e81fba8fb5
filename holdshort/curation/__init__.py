"""Flight curation: airport code recovery, deduplication, derived columns and lookup joins."""
