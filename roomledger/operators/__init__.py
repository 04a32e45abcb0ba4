"""Generic DataFrame operators the hotel jobs are built from."""
