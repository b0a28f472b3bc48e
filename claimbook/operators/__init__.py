"""DataFrame-to-DataFrame transformations that don't read sources or publish outputs.

A ``scope`` parameter names the columns that isolate independent exports, such as ``run_id``. Rows
are only combined with rows in the same scope, so one job can process thousands of exports.
"""
