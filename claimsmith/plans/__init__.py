"""The jobs, each a function of a session and an input folder."""
