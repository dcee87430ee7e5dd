-- Each band with its exclusive upper limit.
SELECT *
FROM (VALUES ('credit', 'Poor', 580), ('credit', 'Fair', 670), ('credit', 'Good', 740),
             ('credit', 'Very Good', 800),
             ('salary', 'Low', 5000000), ('salary', 'Lower Middle', 15000000),
             ('salary', 'Middle', 30000000), ('salary', 'Upper Middle', 50000000),
             ('age', 'Young', 30), ('age', 'Middle', 46), ('age', 'Senior', 61),
             ('balance', 'Low', 50000), ('balance', 'Medium', 100000), ('balance', 'High', 150000)
     ) limits(measure, band, below)
