"""trafficlens: find road incidents in short public posts with Spark.

The library turns an archive (or a broker stream) of social posts into an
incident table and a heat map:

    posts -> keyword filter -> clean -> bag of words -> logistic regression
          -> keep positives -> find the street -> geocode -> incidents -> heat map

Everything runs as DataFrame / Spark SQL / MLlib / Structured Streaming jobs.

Sub-packages:

* ``sources``   -- table readers with declared schemas, broker-record decoding
* ``functions`` -- column expressions: cleaning, tokens, timestamps, addresses, geo
* ``operators`` -- DataFrame operators: dedupe, geocoding, scoring, training, episodes
* ``sinks``     -- idempotent writers for corpus, incident and message tables
* ``streaming`` -- Structured Streaming jobs over broker records
* ``plans``     -- named end-to-end queries taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
