"""eavlake: building-model analytics on Spark.

LCA, cost and model-property data arrive as landed topic records, HTTP bodies and
stored IFC (STEP) files. eavlake validates them, reshapes them into typed long-format
entity-attribute-value (EAV) tables, keeps those tables current with a replay-safe
keyed upsert, and turns them back into wide reports, history and quality checks.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL
expressions. Actions happen only where a job persists something: the streaming
consumers and the upsert table write their folders, and a few jobs write a stage
table below ``spark.checkpoint.dir`` (``eavlake.session.materialize``) to cut a
lineage that is read several times.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
