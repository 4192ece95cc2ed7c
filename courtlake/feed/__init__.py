"""Transform feed responses into silver rows by selecting, validating and flattening documents."""
