"""Job-postings dimensional warehouse on Spark.

Turns nested job-posting documents into a star schema (calendar, company, job,
advert, applicant, benefit and skill dimensions, a factless application fact and
two bridges), checks it, and answers the reporting questions a hiring analytics
team asks of it. Every job takes a ``SparkSession`` and paths, and is expressed
with the DataFrame and SQL APIs so Catalyst plans and distributes the work.
"""

__all__ = ["schemas"]
