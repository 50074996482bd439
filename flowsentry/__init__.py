"""flowsentry: network-flow threat classification and monitoring as Spark jobs.

Subpackages:
    sources    -- table readers, scoring-payload parsing, CSV header handling
    functions  -- reusable column expressions and small statistical helpers
    operators  -- DataFrame-in, DataFrame-out building blocks
    models     -- distributed tree ensembles, model bundles and TreeSHAP
    plans      -- whole jobs over a folder of tables, one function per job
    streaming  -- Structured Streaming forms of the scoring, drift and alert jobs
"""
