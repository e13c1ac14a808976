"""Data quality tests that determine whether a build can be published, and audits that diagnose their findings."""
