"""File-backed topics that tests populate one record at a time."""

from riskweave.sources.inputs import Topics
from tests.made_up import START, Tables, record, risk


class Feed:
    """Publishes test records to file-backed topics and creates jobs that consume them."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.next_offset = 0
        self.topics = Topics.in_folder(Tables().write(folder))

    def job(self, kind, **kwargs):
        return kind(self.spark, self.topics, str(self.folder / kind.__name__), **kwargs)

    def change(self, value, record_ts=START, times=1):
        Tables(store_changes=self._records(value, record_ts, times)).write(self.folder)

    def score(self, email, record_ts=START, score=1.0, taken=None, times=1):
        value = risk(email, score, taken or record_ts)
        Tables(risk_events=self._records(value, record_ts, times)).write(self.folder)

    def _records(self, value, record_ts, times):
        self.next_offset += times
        return [record(self.next_offset - i, value, record_ts) for i in range(times)]
