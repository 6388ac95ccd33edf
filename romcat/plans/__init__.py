"""Multi-step jobs: resumable catalogue loads, reloads and identification."""
