"""DataFrame transformations that help SMEs decide where to bid.

A `contracts` parameter expects the output of `identified_contracts`. A `raw_snapshot` parameter
expects an uncleaned snapshot, for analyses that need co-holders, historical versions or raw values.
"""
