"""Column expressions for clinical text, timestamps, random sampling and model outputs."""
