"""Reports over the union of the fact tables.

Facts are aggregated by their dimension ids before joining the dimensions. Unless a report
states otherwise, facts are used as is, including both-sex rows, all-age rows and duplicates.
"""
