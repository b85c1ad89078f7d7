"""Jobs and queries: layer builds, marts, reports, audits and analyses."""
