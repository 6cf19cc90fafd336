"""Default limits. Every function that uses one also takes it as an argument."""

MAX_ROWS = 100  # maximum rows in any result returned to a user
SAMPLE_LIMIT = 10  # rows in a random sample
HEAD_SIZE = 3  # rows shown in a table description
STATEMENT_TIMEOUT_MS = (
    5000  # timeout for user statements and statements sent to a source database
)
BATCH_TIMEOUT_MS = 3_600_000  # timeout for a statement run as a batch job
CONNECTIONS = 4  # concurrent connections to a source database
ROWS_PER_RANGE = 500_000  # rows read per statement from a source database
FILES_PER_BATCH = 1000  # files per streaming micro-batch
