"""Query plans built on the star: reports, chart datasets, validation of the
lateness list, and the end-to-end load and reporting jobs."""
