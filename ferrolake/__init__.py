"""ferrolake: a Spark-native warehouse and market analytics library for a steel plant.

The library loads a star-schema warehouse from operational tables by keyed upsert,
explodes customer orders through the bill of materials into purchases and stock
movements, turns landed spot-price payloads into hourly prices, profiles and
forecasts them, and extracts quotes and categorised, sentiment-labelled news from
landed web documents.  Every job is a DataFrame plan; see ``ferrolake.plans``.
"""

__all__ = ["session"]
