"""Jobs that build terrain and surface models without edge artefacts at file boundaries."""
