"""The warehouse jobs: typing, dimension and fact loads, refresh and publishing,
constraint audits, reports and analyses."""
