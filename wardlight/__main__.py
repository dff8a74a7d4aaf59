"""Run a job with `python -m wardlight`."""

from wardlight.cli import main

main()
