"""brasa: Spark-native cleansing, modelling and quality jobs for a restaurant chain's operational data.

Raw marketing, finance and people tables go through three layers: raw (landed unchanged), silver
(typed, cleaned, validated, with rejected rows quarantined) and gold (dimensions, facts, indicators),
with contracts checked before anything is published.  Every step is a plain DataFrame function built
from Spark's native expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
