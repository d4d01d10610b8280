"""headway: transit telemetry and timetable analytics on Apache Spark.

The library turns a vehicle telemetry topic into a delay fact lake and hourly
route performance, and curates timetable (GTFS) feed snapshots into routes,
stops, trips and calendar tables.  Everything is expressed as Spark DataFrame
plans so that the same code runs on a laptop and on a large cluster.

Layout:
    functions/  column expressions (time keys, delay rules, payload codec, feed values)
    sources/    readers for the topic, the fact lake and landed feed files
    operators/  DataFrame -> DataFrame transforms (facts, performance, feeds, quality)
    sinks/      partitioned Parquet writers
    plans/      end-to-end jobs that read tables and return or write results:
                telemetry.py (topic), performance.py (fact table), feeds.py
                (timetables), refresh.py (exactly-once facts, refreshes,
                compaction), landing.py (archive landing and curation)
    streaming/  Structured Streaming jobs over the telemetry topic
"""

__version__ = "0.1.0"
