"""DataFrame transformations that neither read nor write tables.

Most take *station days*, the package's internal time series format: see `airledger.operators.records`.
"""
