"""The ticket service: each job message is answered with the tickets of the
stored offer file it names.

Messages and stored files are both streams, joined on the request key, so a
message may come before its file and is answered once both are there.  The
join keeps only keys; file contents are read when a request is answered.  An
answer replaces that request's earlier tickets in the ticket folder, so resent
messages, replayed batches and further runs into the same folder change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators import intake
from fareflow.plans.gold import landed_tickets
from fareflow.sources import landing
from fareflow.sources import tickets as ticket_io
from fareflow.streaming.common import batch_sink


def answer_requests(asked: DataFrame, files_folder: str, airlines: DataFrame, airports: DataFrame, output: str) -> None:
    """Stores the tickets of every request in ``asked`` (``request_key``) whose
    file lies in ``files_folder``.  A request whose file is invalid or yields no
    ticket loses its earlier ones."""
    # Spark lists the files of a scan on the driver; these are their names.
    names = [r.request_key for r in asked.select("request_key").distinct().collect()]
    if not names:
        return
    stored = landing.offer_file_scan(asked.sparkSession, files_folder).where(F.col("file_name").isin(names))
    files = landing.file_check(stored).persist()
    tickets = landed_tickets(landing.file_offer_documents(files), airlines, airports)
    ticket_io.replace_requests(files.select(F.col("file_name").alias("request_key")), tickets, output)
    files.unpersist()


def ticket_service(messages_stream: DataFrame, files_folder: str, airlines: DataFrame, airports: DataFrame,
                   output: str, checkpoint: str) -> StreamingQuery:
    """Starts the service over a stream of job messages (``message_id, sent_at,
    body``) and the folder of stored offer files; tickets go to the ticket
    folder ``output``."""
    usable = intake.job_message_intake(messages_stream).where("reject_reason IS NULL")
    files = landing.offer_file_stream(messages_stream.sparkSession, files_folder).select("file_name")
    ready = usable.join(files, F.col("filename") == F.col("file_name")).select(F.col("file_name").alias("request_key"))
    return batch_sink(
        ready, checkpoint, lambda batch, _: answer_requests(batch, files_folder, airlines, airports, output)
    )
