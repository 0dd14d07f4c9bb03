"""Topic maintenance jobs: inspect, archive and route records, and resume consumption."""
