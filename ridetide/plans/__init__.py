"""End-to-end jobs that run the operators on their inputs and write to an output folder."""
