"""End-to-end jobs (:mod:`pipelines`) and named queries over a data folder (:mod:`queries`)."""
