"""Parameters for the built-in queries. The underlying jobs accept any source, batch and slice."""

SOURCE_SYSTEM = "ERP_NORTH"
SECOND_SOURCE_SYSTEM = "CRM_NORTH"
SLICE_NAME = "erp_north_feed"
BATCH_ID = "B20240328"
DEVELOPMENT = "dev"

# Completed files from batches before this one are archived.
ARCHIVE_BEFORE = "B20240322"

# Maximum fraction by which a guarded load may shrink its slice.
MAX_SHRINK = 0.5

# Models are trained on the batches before this one and score the rest.
FIRST_UNSEEN_BATCH = "B20240322"
