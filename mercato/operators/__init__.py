"""Relational operators the feeds need beyond single built-ins: the signed dedup
ledger, latest-batch merges, snapshot diffs and ranked top-k."""
