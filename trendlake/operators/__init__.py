"""DataFrame-to-DataFrame transforms: cleansing, flattening, joins and analytics."""
