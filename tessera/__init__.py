"""tessera: geographic crosswalks on Spark.

The library merges boundary sources into one zone catalogue, assigns points
such as postcodes to the zones that contain them, measures how two sets of
zones overlap by area and by population, reports how well they nest, converts
tables or streams of typed postcodes to zone codes and checks the quality of
the tables it publishes.  Geometry is handled with ordinary DataFrame
expressions over nested vertex arrays, so no geometry library is needed.
"""

__all__ = ["session", "model"]
