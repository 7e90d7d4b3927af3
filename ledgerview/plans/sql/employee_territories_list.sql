-- Distinct (employee, territory) pairs on file, with trailing blanks removed.
SELECT DISTINCT e.employeeid, e.lastname, e.firstname, t.territoryid,
       rtrim(t.territorydescription) AS territorydescription, t.regionid
FROM employee_territories et
JOIN employees e ON e.employeeid = et.employeeid
JOIN territories t ON t.territoryid = et.territoryid
