"""Whole jobs: reports, backfill, dispatch, analytics and audits."""
