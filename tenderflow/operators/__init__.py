"""DataFrame-to-DataFrame transformations.

`ranking`, `joins`, `sizing`, `quantiles`, `sequences`, `graphs`, `partners` and `similarity` are
general-purpose building blocks that are robust to key skew. The other modules contain the business
logic for profiling, cleaning, expiry, the feed, market analytics and search.
"""
