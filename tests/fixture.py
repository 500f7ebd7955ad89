"""A small hiring fixture aimed at the report rules. All names are made up."""

DEPARTMENTS = [(1, "Engineering"), (2, "Marketing"), (3, "Sales"), (4, "Sales"), (5, "Legal"), (6, "analytics")]
JOBS = [(1, "Software Engineer"), (2, "Data Analyst"), (3, "Recruiter")]
HIRES = [
    (1, "Ana", "2021-01-15T10:30:00Z", 1, 1),
    (2, "Ben", "2021-03-31T23:59:59Z", 1, 1),
    (3, "Cam", "2021-04-01T00:00:00Z", 1, 1),
    (4, "Dee", "2021-07-04", 1, 2),
    (5, "", "2021-10-01 08:00:00", 1, None),
    (6, "Fay", "2021-12-31T23:59:59Z", 2, 2),
    (7, "Gus", "2021-05-05T12:00:00Z", 3, 3),
    (8, "Hal", "2021-06-06T12:00:00Z", 4, 3),
    (9, "Ida", "2021-08-08T12:00:00Z", None, 2),
    (10, "Jo", "2021-09-09T12:00:00Z", 99, 2),
    (11, "Kit", "2020-12-31T23:59:59Z", 2, 1),
    (12, None, "", 2, 2),
    (13, "Max", "2022-01-01T01:00:00+05:00", 6, 2),
    (14, "Noa", "2021-02-02T12:00:00Z", 6, 77),
    (15, "Oli", "2021/03/03", 2, 1),
]
HIRE_SCHEMA = "id bigint, name string, datetime string, department_id bigint, job_id bigint"


def frames(spark):
    return (
        spark.createDataFrame(HIRES, HIRE_SCHEMA),
        spark.createDataFrame(DEPARTMENTS, "id bigint, department string"),
        spark.createDataFrame(JOBS, "id bigint, job string"),
    )
