"""Storage access: landing directories, exports, stores and scratch space."""
