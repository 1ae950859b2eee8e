"""End-to-end jobs: full load, batch merge, analysis and sanity-check runs."""
