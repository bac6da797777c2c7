"""The monthly pipeline: run directory layout, processing steps and recovery of interrupted runs."""
