"""Default parameter values for the plans."""

from datetime import date

from txfeatures.functions.clock import HOUR, MINUTE, day_start_millis

# Last local day in the archive. Seeded counts use the archive through this day, then the topic.
LAST_ARCHIVED_DAY = date(2024, 12, 31)
SEED_CUTOFF_MILLIS = day_start_millis(LAST_ARCHIVED_DAY) + 24 * HOUR
SNAPSHOT_MILLIS = day_start_millis(LAST_ARCHIVED_DAY) + 23 * HOUR

FIRST_REPLACED_DAY = date(2024, 12, 28)
LAST_REPLACED_DAY = date(2024, 12, 29)

FIRST_SCANNED_BUCKET = "2024-12-24/22/00"
LAST_SCANNED_BUCKET = "2024-12-25/01/59"

# The fraud model is trained on requests before this cutoff and evaluated on the rest.
TRAINING_END_MILLIS = day_start_millis(date(2024, 12, 28))

WATERMARK_DELAY_MILLIS = 10 * MINUTE
RECORDS_PER_FILE = 20
CONSUMER_GROUP = "features"
ARCHIVER_GROUP = "backup"
REPORT_ZONE = "Europe/London"
