"""Ready-made batch jobs over the platform's logs, one function per job.

Every job takes ``(spark, data_dir, **parameters)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame; nothing is collected.
"""
