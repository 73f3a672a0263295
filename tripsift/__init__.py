"""tripsift: Spark jobs that clean raw taxi trip records and analyse the result.

The package is a set of composable ``DataFrame -> DataFrame`` and ``Column -> Column``
functions plus end-to-end jobs built from them:

* ``sources``   – read trip files whose physical types drift, the zone lookup,
                  resource logs and the run log; write and replace outputs.
* ``functions`` – column expressions: trip duration, time features, the guarded speed
                  with exact decimal rounding, resource-log parsing, row hashes.
* ``operators`` – reusable relational steps: cleaning rules, zone enrichment, exact and
                  approximate quantiles, top-k, table fingerprints and diffs, PageRank.
* ``plans``     – the cleaning job and the reports built on its output.
* ``streaming`` – the same cleaning rules as Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
