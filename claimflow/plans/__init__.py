"""Study presets, the end-to-end job and ready-to-run jobs over a release folder."""
