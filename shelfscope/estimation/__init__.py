"""Statistical estimation: robust benchmarks, calibrated weights, sketches, standard errors and sampling."""
