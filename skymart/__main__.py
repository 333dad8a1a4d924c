from skymart.cli import main

main()
