"""DuckDB statements of the expected results of jobs whose output plain SQL states exactly.

Each statement reads the input tables registered as views under their names and
is kept beside its job's code; this index maps job names to them for the tests.
"""

from eavlake.plans.storage import (BLOB_REGISTRATION_LOG_SQL, BLOB_REQUEST_REJECTS_SQL, IFC_FILE_MANIFEST_SQL,
                                   LATEST_MODELS_SQL, UPDATES_PER_UPLOAD_SQL)

ORACLE_SQL = {
    "blob_request_rejects": BLOB_REQUEST_REJECTS_SQL,
    "blob_registration_log": BLOB_REGISTRATION_LOG_SQL,
    "updates_per_upload": UPDATES_PER_UPLOAD_SQL,
    "latest_models": LATEST_MODELS_SQL,
    "ifc_file_manifest": IFC_FILE_MANIFEST_SQL,
}
