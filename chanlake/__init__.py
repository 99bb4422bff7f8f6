"""chanlake: a Spark warehouse for posts and photos from public messaging channels.

The package turns landed JSON files, fetched posts, stored images and
object-detector output into a cleaned raw message table, a star schema
(channels, dates, messages, image detections), data-quality checks and
reports (top terms, channel activity, visual content, keyword search).
Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole job and nothing passes through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
