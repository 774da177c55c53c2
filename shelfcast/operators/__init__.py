"""DataFrame transformations.

A ``panel`` argument may contain any number of duplicate rows: operators deduplicate by store, product and
day. NaN must already be converted to null, as the readers in :mod:`shelfcast.sources` do.
"""
