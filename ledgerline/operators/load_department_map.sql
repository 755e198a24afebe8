SELECT department, faculty FROM department_map
